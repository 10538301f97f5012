"""Federated jobs across this branch's tables and another branch's database.

Each job takes a ``connection``. Without one, it uses an embedded database seeded from the input
directory. That is suitable for testing on a single machine, but not for a cluster.
"""
