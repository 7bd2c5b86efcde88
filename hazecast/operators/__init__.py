"""DataFrame transformations. They take and return DataFrames and do not depend on table locations."""
