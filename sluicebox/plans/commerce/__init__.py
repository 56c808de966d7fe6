"""Commerce jobs on the exported tables: order totals, payments, inventory and reports."""
