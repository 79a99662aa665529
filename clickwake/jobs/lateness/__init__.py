"""Jobs that measure and count out-of-order clicks and correct results for late data."""
