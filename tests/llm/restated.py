"""Plain restatements of the corpus operators for small inputs: (doc_id, text) pairs to results by doc_id."""
import hashlib
import re
from collections import Counter, defaultdict
WS = re.compile('[^\\x20\\x09-\\x0D]+')
LOW = str.maketrans('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')


def rule_counts(docs):
    o = {}
    for d, t in docs:
        t = t or ''
        w = WS.findall(t)
        n = len(w)
        g = [tuple(w[i:i + 5]) for i in range(n - 4)]
        c = Counter(g)
        m = [0] * n
        for i, x in enumerate(g):
            if c[x] > 1:
                for j in range(i, i + 5):
                    m[j] = 1
        seen = set()
        dup = 0
        for l in t.split('\n'):
            if WS.search(l):
                if l in seen:
                    dup += 1
                seen.add(l)
        r = sum(m)
        o[d] = (n, sum(map(len, w)), len(re.findall('[#*$%&|<>]', t)), dup, r, n < 10 or 100 * r > 20 * n)
    return o


def similar_groups(docs):
    S = {}
    for d, t in docs:
        w = WS.findall((t or '').translate(LOW))
        S[d] = set((tuple(w[i:i + 5]) for i in range(len(w) - 4))) or ({tuple(w)} if w else set())
    inv = defaultdict(list)
    for d, s in S.items():
        for x in s:
            inv[x].append(d)
    p = {d: d for d in S}

    def f(x):
        while p[x] != x:
            p[x] = p[p[x]]
            x = p[x]
        return x
    for d, s in S.items():
        c = Counter()
        for x in s:
            for e in inv[x]:
                if e < d:
                    c[e] += 1
        for e, k in c.items():
            if 100 * k >= 75 * (len(s) + len(S[e]) - k):
                a, b = (f(d), f(e))
                p[max(a, b)] = min(a, b)
    return {d: (len(S[d]), f(d)) for d in S}


def without_shared_lines(docs):
    strip = ' \t\n\x0b\x0c\r'
    key = lambda l: l.strip(strip).translate(LOW)
    hold = defaultdict(set)
    for d, t in docs:
        for l in (t or '').split('\n'):
            k = key(l)
            if len(k) >= 20:
                hold[k].add(d)
    o = {}
    for d, t in docs:
        L = (t or '').split('\n')
        K = [l for l in L if not (len(hold.get(key(l), ())) >= 3 and max(hold[key(l)]) != d)]
        o[d] = (len(L), len(L) - len(K), hashlib.sha256('\n'.join(K).encode()).hexdigest())
    return o


def without_repeated_strings(docs, n=100):
    seen = set()
    o = {}
    for d, t in sorted(docs):
        b = (t or '').encode()
        cov = bytearray(len(b))
        for i in range(len(b) - n + 1):
            w = hash(b[i:i + n])
            if w in seen:
                cov[i:i + n] = b'\x01' * n
            else:
                seen.add(w)
        runs = len(re.findall(b'\x01+', bytes(cov)))
        o[d] = (len(b), sum(cov), runs, hashlib.sha256(bytes((x for x, c in zip(b, cov) if not c))).hexdigest())
    return o


def without_shared_passages(docs, n=50):
    first = {}
    W = {}
    for d, t in sorted(docs):
        w = WS.findall(t or '')
        W[d] = w
        for i in range(len(w) - n + 1):
            first.setdefault(tuple(w[i:i + n]), d)
    o = {}
    for d, w in W.items():
        cov = [0] * len(w)
        for i in range(len(w) - n + 1):
            if first[tuple(w[i:i + n])] < d:
                cov[i:i + n] = [1] * n
        o[d] = (len(w), sum(cov), hashlib.sha256(' '.join((x for x, c in zip(w, cov) if not c)).encode()).hexdigest())
    return o
