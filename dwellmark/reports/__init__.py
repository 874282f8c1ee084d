"""Report functions that transform event or session DataFrames into result DataFrames."""
