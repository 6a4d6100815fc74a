"""Reading raw exports and storing or publishing relations."""
