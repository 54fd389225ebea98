"""firmscope: Spark DataFrame operators for entity-by-period panels and their text.

The package cleans a firm-year financial panel (firm and peer-group fills, ratio
fills, caps, logs and size bins), profiles it, fits and selects linear
regressions from one distributed moment pass, grows and prunes classification
trees, scores them, and finds the words that characterise a class
of business descriptions.  Every operator takes and returns DataFrames; only
model-sized summaries reach the Spark driver.
"""

__version__ = "0.1.0"
