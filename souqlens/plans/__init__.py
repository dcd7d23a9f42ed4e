"""Report plans: functions from retail DataFrames to report DataFrames."""
