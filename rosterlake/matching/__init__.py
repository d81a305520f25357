"""Entity resolution for departments and people that appear under different names and ids."""
