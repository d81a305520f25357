"""Business rules as lazy DataFrame transformations that write no outputs."""
