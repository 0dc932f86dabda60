"""I/O for input tables, the sales API, XML, JSON and warehouse tables."""
