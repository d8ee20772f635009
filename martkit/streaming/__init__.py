"""Streaming versions of the flight and run jobs, built from the same DataFrame transformations.

No job sets a watermark, so late data is never dropped and every table matches the batch result
over all rows received so far. The trade-off is that state grows with the number of keys, so it is
stored in RocksDB rather than on the heap.
"""
