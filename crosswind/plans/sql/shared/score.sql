0.5e0 * bicycle + 5e0 * car + motorcycle + 10e0 * bus + 8e0 * truck
