"""Reading inputs and writing results: typed tables and wide-column cells."""
