"""The refine, warehouse and export stages and the runs that chain them."""
