"""Graph analytics on customers, payment devices and browsers."""
