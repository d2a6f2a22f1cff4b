"""Tree ensembles trained on the full training set.

MLlib's gradient boosting runs one job per level of every tree of every model, on the order of a
hundred thousand jobs for a grid search. It also lacks a leaf limit, early stopping and support for
missing values. Here, one aggregation serves many folds and hyperparameter settings at once.

MLlib's random forest shuffles a dense histogram for each of a million nodes from every partition.
Here, histograms are sent only for large nodes.
"""
