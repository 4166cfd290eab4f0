"""Writers for warehouse tables, relational databases and GeoJSON files."""
