"""Preparing documents as language-model training data.

``quality``, ``neardup``, ``decontamination``, ``mixing`` and ``sharding`` are the
steps of the corpus pipeline; ``extraction``, ``language``, ``secrets``, ``scoring``
and ``spotsigs`` stand on their own. ``plans`` runs each over a folder of tables.
"""
