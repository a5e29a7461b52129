"""Reports on antenna load, health and handover topology."""
