"""Reports on rooms, restaurants, marketing and customers."""
