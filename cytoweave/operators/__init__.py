"""Analysis steps implemented as DataFrame transformations.

Model-based operators share two column names. ``unit`` (bigint) identifies a group of cells that is analysed
independently, such as a tissue slice; a single call processes all units, and an ungrouped dataset is unit 0.
``cell_id`` (bigint) uniquely identifies a cell, spot or bead across all units.
"""
