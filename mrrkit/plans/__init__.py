"""Job plans: joins with size checks, full builds, incremental refreshes and report jobs."""
