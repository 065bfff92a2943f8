"""Forum operators: DataFrame-to-DataFrame functions over a Forum bundle."""
