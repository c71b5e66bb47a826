"""A corpus-wide n-gram language model, stored as sharded Elias-Fano tries.

`vocabulary` encodes texts as word ids, `sharding` partitions n-grams evenly, `trie` defines the shard
format, and `model` contains the Spark jobs that build the shards and score texts.
"""
