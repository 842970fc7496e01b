"""Row builders, sample data and assertion helpers shared by the tests."""
