"""Within-class nearest-neighbour search by Euclidean distance, used for oversampling.

Both search methods sort each class to co-locate nearby rows, split it into blocks of bounded size, and
compute distances within tasks. Tasks emit only the top-k neighbours of each row.
"""
