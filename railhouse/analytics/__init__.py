"""Analytics on the data lake zones: punctuality, running times, stations and connections."""
