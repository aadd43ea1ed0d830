"""Training-data preparation: operators that turn a raw text corpus into model input.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the
corpus tables of an input folder.  Intermediate tables go to the cluster's shared
checkpoint folder, so a lost executor never costs more than the tasks it was running.
"""
