"""DataFrame transformations that implement the study's methodology. Jobs read the input and write the output."""
