"""Column expressions shared by the operators. All are independent of time zone and ANSI mode."""
