"""End-to-end batch jobs. Each job reads its inputs, writes its outputs and returns the written results."""
