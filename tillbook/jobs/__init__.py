"""Restartable batch jobs that update the warehouse or publish from it."""
