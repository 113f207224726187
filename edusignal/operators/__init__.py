"""Table operators: DataFrame -> DataFrame functions that suit ``DataFrame.transform``."""
