"""Reports that compare each user's usage with their hourly quota."""
