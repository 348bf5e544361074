"""Load plans: jobs that populate and update the warehouse."""
