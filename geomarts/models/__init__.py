"""Predictive models trained on the event history.

Supervised models use features as of an earlier cutoff and labels from the period after it. Later
data deliveries are used only to report actual outcomes alongside the predictions.
"""
