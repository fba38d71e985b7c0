"""Jobs that incrementally update stored tables with each delivery."""
