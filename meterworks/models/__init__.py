"""Models trained on valid trips, stored as tables and scored with joins."""
