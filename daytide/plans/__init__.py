"""File listing plans: path templates, rolling windows and the feeds that configure them."""
