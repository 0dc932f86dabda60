"""Market analyses of the stored sales, and comparisons with villas, leases and auctions."""
