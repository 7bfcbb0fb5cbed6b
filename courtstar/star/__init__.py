"""The star schema: five dimensions and a fact table with one row per player per match."""
