"""Batch jobs that modify the lake. Each can be safely interrupted at any point and restarted."""
