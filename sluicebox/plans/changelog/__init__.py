"""Jobs on the change log: current state, history, and audits against the export."""
