"""Tree ensemble methods that MLlib lacks: multiclass boosting, extra trees, out-of-bag votes and isolation forests.

Splits are chosen on the executors from histograms aggregated across data partitions (Panda et al., 2009), in passes
shared by all trees, folds and candidates. Boosted trees are built entirely this way. Forest trees, whose size scales
with the data, are built this way until a node is small enough to finish its subtree locally in a single task.
"""
