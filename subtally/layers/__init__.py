"""Warehouse layers: raw tables are cleaned into ``stg_`` tables, then modelled as ``dim_`` and ``fact_`` marts."""
