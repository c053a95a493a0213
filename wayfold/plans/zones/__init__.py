"""Zone attribution for events and users, and per-zone audience and activity reports."""
