"""Column expressions: keyed draws, taxonomy and prices, zone-free time, fault flags."""
