"""Reports on traffic by user, app and location."""
