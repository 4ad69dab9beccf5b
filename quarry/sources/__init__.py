"""Readers and writers: table loading, flow-bill messages, staff records, history responses, event logs."""
