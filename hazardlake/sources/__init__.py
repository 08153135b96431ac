"""Table readers, validation of landed responses and one parser per feed."""
