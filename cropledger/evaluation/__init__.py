"""Accuracy reports comparing predicted and actual prices."""
