"""Model catalog: ownership, resource usage and optimization priorities."""
