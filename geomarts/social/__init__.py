"""Social graph analysis, link prediction and evaluation of friend suggestions."""
