"""Writers: warehouse tables and delimited exports."""
