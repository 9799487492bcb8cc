"""Machine learning models for political positions, voting blocs and audit risk."""
