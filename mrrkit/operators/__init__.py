"""DataFrame operators: cleaning, marts, KPIs, recognition variants, checks and profiling."""
