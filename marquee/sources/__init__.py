"""Reading raw tables with declared schemas, and publishing versioned tables."""
