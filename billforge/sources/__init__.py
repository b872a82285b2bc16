"""Sources: typed scans of usage feeds and the billing side tables."""
