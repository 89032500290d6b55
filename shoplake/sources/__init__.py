"""Reading inputs and writing outputs: files, output folders, the catalog and relational databases."""
