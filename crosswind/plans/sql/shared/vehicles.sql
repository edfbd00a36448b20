bicycle, car, motorcycle, bus, truck
