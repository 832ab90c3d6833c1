"""Reading, seeding and appending tables, and captured app orders."""
