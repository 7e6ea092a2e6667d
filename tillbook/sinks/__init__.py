"""Writers for warehouse tables and daily CSV files."""
