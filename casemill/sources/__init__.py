"""Input schemas, file formats and job output tables."""
