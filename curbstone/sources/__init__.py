"""Reading inputs with declared schemas, and writing results and registering them in the catalog."""
