"""Column expressions shared by the operators: usable values, colour rules, text, neuron."""
