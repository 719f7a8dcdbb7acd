"""Readers and writers: input tables, raw sales feeds, layer tables, versioned tables, exports."""
