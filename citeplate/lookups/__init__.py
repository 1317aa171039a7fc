"""Per-key totals of ``key,value`` records, adjusted by the amounts in a lookup file."""
