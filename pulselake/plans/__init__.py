"""Jobs that read and write a warehouse. All are safe to rerun after an interruption."""
