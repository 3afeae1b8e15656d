"""Test plans: tables of test cases that name dataset pairs and the checks to run."""
